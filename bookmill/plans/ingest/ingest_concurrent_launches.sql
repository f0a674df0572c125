-- Competing jobs end as one job would.
-- uses: ingest_books
SELECT * FROM ingest_books
