-- uses: standardize_events
FROM standardize_events
