-- uses: input_contributions
SELECT * EXCLUDE place FROM input_contributions WHERE driver_rank <= 3
