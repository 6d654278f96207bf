-- DuckDB keeps the stored order of a plain scan.
SELECT * FROM provider_claims LIMIT 10
