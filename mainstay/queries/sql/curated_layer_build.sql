-- uses: pipe_years
SELECT * EXCLUDE (path, criticality) FROM pipe_years WHERE path = 'curated' AND split IS NOT NULL
