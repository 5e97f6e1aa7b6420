legacy_with_text AS (
    SELECT * REPLACE (
            if(isfinite(loan_amount), loan_amount, NULL) AS loan_amount,
            if(isfinite(interest_rate), interest_rate, NULL) AS interest_rate,
            if(isfinite(debt_to_income_ratio), debt_to_income_ratio, NULL) AS debt_to_income_ratio
        ),
        list_transform([start_date, end_date], lambda written: if(
            regexp_full_match(written, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *') AND trim(written) >= '0001',
            try_cast(written AS DATE), NULL
        )) AS dates
    FROM legacy_loans
),
legacy AS (
    SELECT * EXCLUDE (dates) REPLACE (dates[1] AS start_date, dates[2] AS end_date, credit_score::DOUBLE AS credit_score)
    FROM legacy_with_text
)
