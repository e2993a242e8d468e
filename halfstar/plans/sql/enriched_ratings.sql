WITH $enriched
SELECT * FROM enriched
