-- uses: pipe_years
SELECT * EXCLUDE (path, break_next_12m, split) FROM pipe_years WHERE path = 'standard' AND split IS NULL
