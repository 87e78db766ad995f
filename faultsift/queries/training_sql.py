"""DuckDB reference SQL for the deterministic training queries."""

VALIDATE_TRAINING_TABLE = """
    SELECT ticket_id, text, label,
           CASE WHEN text IS NULL THEN 'null_text' WHEN label IS NULL THEN 'null_label'
                ELSE 'usable' END AS status
    FROM tickets"""

INDEX_LABELS = """
    SELECT ticket_id, (dense_rank() OVER (ORDER BY size DESC, label) - 1)::INT AS label_index,
           label AS decoded_label
    FROM (SELECT *, count(*) OVER (PARTITION BY label) AS size
          FROM tickets WHERE text IS NOT NULL AND label IS NOT NULL)"""
