"""Column expressions: strict parsing, cohort keys, labels, formatting, hashing."""
from admitlens.functions.hashing import key_uniform
from admitlens.functions.keys import pack_key, unpack_key
from admitlens.functions.labels import aid_label, risk_score
from admitlens.functions.parsing import empty_as_null, strict_date, strict_double, strict_int

__all__ = [
    "aid_label",
    "empty_as_null",
    "key_uniform",
    "pack_key",
    "risk_score",
    "strict_date",
    "strict_double",
    "strict_int",
    "unpack_key",
]
