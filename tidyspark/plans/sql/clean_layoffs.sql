-- Layoff events deduplicated (ignoring case and accents), trimmed and standardized.
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY lower(strip_accents(company)), lower(strip_accents(location)), lower(strip_accents(industry)), total_laid_off, lower(strip_accents(percentage_laid_off)), lower(strip_accents(date)), lower(strip_accents(stage)), lower(strip_accents(country)), funds_raised_millions ORDER BY company ASC NULLS FIRST, location ASC NULLS FIRST, industry ASC NULLS FIRST, total_laid_off ASC NULLS FIRST, percentage_laid_off ASC NULLS FIRST, date ASC NULLS FIRST, stage ASC NULLS FIRST, country ASC NULLS FIRST, funds_raised_millions ASC NULLS FIRST) AS row_num
  FROM layoff_reports
), cleaned AS (
  SELECT trim(company, ' ') AS company, location,
         CASE WHEN starts_with(lower(strip_accents(industry)), 'crypto') THEN 'Crypto' ELSE industry END AS industry,
         total_laid_off, percentage_laid_off, try_strptime(date, '%m/%d/%Y')::DATE AS date, stage,
         CASE WHEN starts_with(lower(strip_accents(country)), 'united states') THEN 'United States' ELSE country END AS country,
         funds_raised_millions
  FROM numbered WHERE row_num = 1
)
SELECT * FROM cleaned
