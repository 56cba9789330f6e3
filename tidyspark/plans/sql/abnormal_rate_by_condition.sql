-- Abnormal test share per condition.
WITH cleaned AS (
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY lower(strip_accents(name)), age, lower(strip_accents(gender)), lower(strip_accents(blood_type)), lower(strip_accents(medical_condition)), lower(strip_accents(date_of_admission)), lower(strip_accents(doctor)), lower(strip_accents(hospital)), lower(strip_accents(insurance_provider)), billing_amount, room_number, lower(strip_accents(admission_type)), lower(strip_accents(discharge_date)), lower(strip_accents(medication)), lower(strip_accents(test_results)) ORDER BY name ASC NULLS FIRST, age ASC NULLS FIRST, gender ASC NULLS FIRST, blood_type ASC NULLS FIRST, medical_condition ASC NULLS FIRST, date_of_admission ASC NULLS FIRST, doctor ASC NULLS FIRST, hospital ASC NULLS FIRST, insurance_provider ASC NULLS FIRST, billing_amount ASC NULLS FIRST, room_number ASC NULLS FIRST, admission_type ASC NULLS FIRST, discharge_date ASC NULLS FIRST, medication ASC NULLS FIRST, test_results ASC NULLS FIRST) AS row_num
  FROM admissions
)
SELECT upper(name) AS name, age, gender, blood_type, medical_condition, date_of_admission, doctor, hospital,
       insurance_provider, abs((round_even((billing_amount) * 100, 0) / 100)) AS billing_amount, room_number, admission_type,
       discharge_date, medication, test_results
FROM numbered WHERE row_num = 1
), prepared AS (
  SELECT name, age, trim(array_to_string(list_transform(string_split(lower(gender), ' '), lambda w: upper(w[1]) || w[2:]), ' '), ' ') AS gender, blood_type, trim(array_to_string(list_transform(string_split(lower(medical_condition), ' '), lambda w: upper(w[1]) || w[2:]), ' '), ' ') AS medical_condition,
         try_strptime(date_of_admission, '%m/%d/%Y')::DATE AS date_of_admission, doctor, hospital, insurance_provider, billing_amount, room_number,
         trim(array_to_string(list_transform(string_split(lower(admission_type), ' '), lambda w: upper(w[1]) || w[2:]), ' '), ' ') AS admission_type, try_strptime(discharge_date, '%m/%d/%Y')::DATE AS discharge_date, medication,
         trim(array_to_string(list_transform(string_split(lower(test_results), ' '), lambda w: upper(w[1]) || w[2:]), ' '), ' ') AS test_results
  FROM cleaned
), staged AS (
  SELECT *, CAST(date_diff('day', date_of_admission, discharge_date) AS INTEGER) AS admission_days FROM prepared
)
SELECT medical_condition, count(*)::BIGINT AS total_patients, count_if(test_results = 'Abnormal')::BIGINT AS abnormal_count,
       (CASE WHEN (count(*)) > 0 THEN (((count_if(test_results = 'Abnormal'))::BIGINT * 20000 + (count(*))::BIGINT) // (2 * (count(*))::BIGINT))::DOUBLE / 100 END) AS abnormal_rate_pct
FROM staged GROUP BY 1 ORDER BY 4 DESC
