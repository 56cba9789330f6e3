-- Repeated layoff events as the deduplication sees them.
WITH groups AS (SELECT count(*) AS n FROM layoff_reports GROUP BY lower(strip_accents(company)), lower(strip_accents(location)), lower(strip_accents(industry)), total_laid_off, lower(strip_accents(percentage_laid_off)), lower(strip_accents(date)), lower(strip_accents(stage)), lower(strip_accents(country)), funds_raised_millions)
SELECT coalesce(sum(n), 0)::BIGINT AS total_rows, count(*)::BIGINT AS groups, count_if(n > 1)::BIGINT AS duplicate_groups,
       coalesce(sum(n - 1), 0)::BIGINT AS surplus_rows
FROM groups
