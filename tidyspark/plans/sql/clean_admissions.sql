-- Admissions with repeated records removed (ignoring case and accents), names upper case,
-- bills rounded half to even and made positive.
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY lower(strip_accents(name)), age, lower(strip_accents(gender)), lower(strip_accents(blood_type)), lower(strip_accents(medical_condition)), lower(strip_accents(date_of_admission)), lower(strip_accents(doctor)), lower(strip_accents(hospital)), lower(strip_accents(insurance_provider)), billing_amount, room_number, lower(strip_accents(admission_type)), lower(strip_accents(discharge_date)), lower(strip_accents(medication)), lower(strip_accents(test_results)) ORDER BY name ASC NULLS FIRST, age ASC NULLS FIRST, gender ASC NULLS FIRST, blood_type ASC NULLS FIRST, medical_condition ASC NULLS FIRST, date_of_admission ASC NULLS FIRST, doctor ASC NULLS FIRST, hospital ASC NULLS FIRST, insurance_provider ASC NULLS FIRST, billing_amount ASC NULLS FIRST, room_number ASC NULLS FIRST, admission_type ASC NULLS FIRST, discharge_date ASC NULLS FIRST, medication ASC NULLS FIRST, test_results ASC NULLS FIRST) AS row_num
  FROM admissions
)
SELECT upper(name) AS name, age, gender, blood_type, medical_condition, date_of_admission, doctor, hospital,
       insurance_provider, abs((round_even((billing_amount) * 100, 0) / 100)) AS billing_amount, room_number, admission_type,
       discharge_date, medication, test_results
FROM numbered WHERE row_num = 1
