SELECT match_id, 'https://scores.example/matches/' || match_id || '.json' AS source_url,
       raw_content, ingested_at
FROM document_versions
QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY match_id)
