"""Shared fragments of the DuckDB SQL that states the expected result of each job.

The statements run in DuckDB over the same tables, registered as views under
their table names; they state each result independently of the Spark code.
"""

# Prepared admissions: empty cells as NULL, strict age, amount and date parsing.
PREPARED_ADMISSIONS_SQL = r"""
SELECT admission_id,
       nullif(name, '') AS name,
       CASE WHEN regexp_full_match(age, '-?[0-9]+') THEN TRY_CAST(age AS INTEGER) END AS age,
       nullif(gender, '') AS gender,
       nullif(blood_type, '') AS blood_type,
       nullif(medical_condition, '') AS medical_condition,
       nullif(date_of_admission, '') AS date_of_admission,
       nullif(doctor, '') AS doctor,
       nullif(hospital, '') AS hospital,
       nullif(insurance_provider, '') AS insurance_provider,
       CASE WHEN regexp_full_match(billing_amount, '-?[0-9]+(\.[0-9]+)?')
            THEN TRY_CAST(billing_amount AS DOUBLE) END AS billing_amount,
       nullif(room_number, '') AS room_number,
       nullif(admission_type, '') AS admission_type,
       nullif(discharge_date, '') AS discharge_date,
       nullif(medication, '') AS medication,
       nullif(test_results, '') AS test_results,
       nullif(region, '') AS region,
       nullif(area_type, '') AS area_type,
       nullif(emergency_risk, '') AS emergency_risk,
       nullif(insurance_type, '') AS insurance_type,
       nullif(eligible_for_financial_aid, '') AS eligible_for_financial_aid,
       nullif(income_bracket, '') AS income_bracket,
       CASE WHEN regexp_full_match(date_of_admission, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(date_of_admission, '%Y-%m-%d') AS DATE) END AS admission_date
FROM admissions
"""


def with_prepared(body: str) -> str:
    """Prefix ``body`` with the ``prepared`` admissions CTE (plus year and month)."""
    return (
        "WITH prepared0 AS (" + PREPARED_ADMISSIONS_SQL + "),\n"
        "prepared AS (SELECT *, CAST(year(admission_date) AS INTEGER) AS admission_year,\n"
        "                    CAST(month(admission_date) AS INTEGER) AS admission_month FROM prepared0)\n"
        + body
    )
