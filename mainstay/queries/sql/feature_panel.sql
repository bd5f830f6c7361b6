-- uses: pipe_years
SELECT * EXCLUDE (path, criticality) FROM pipe_years WHERE path = 'standard' AND split IS NOT NULL
