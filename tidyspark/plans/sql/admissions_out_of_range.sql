-- Raw admissions with an impossible age or a negative bill.
SELECT * FROM admissions WHERE age < 0 OR age > 120 OR billing_amount < 0
