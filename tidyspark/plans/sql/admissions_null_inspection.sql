-- Missing names, ages, conditions and bills in the raw admissions table.
SELECT count(*)::BIGINT AS total_rows, count_if(name IS NULL)::BIGINT AS null_name, count_if(age IS NULL)::BIGINT AS null_age,
       count_if(medical_condition IS NULL)::BIGINT AS null_condition, count_if(billing_amount IS NULL)::BIGINT AS null_billing
FROM admissions
