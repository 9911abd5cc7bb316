"""DuckDB SQL for the training set."""

from jobsift.plans.sql import CURRENT_ROWS_CTE, has_text_sql
from jobsift.schemas import LABEL_SECTIONS

TRAINING_EXAMPLES_SQL = rf"""
WITH {CURRENT_ROWS_CTE},
examples AS (
    SELECT DISTINCT job_id,
           E'<|im_start|>system\nParse the job description into JSON.<|im_end|>\n'
           || E'<|im_start|>user\nJob Description:\n' || job_description
           || E'\n\nExtract the structured data into the specified JSON format.<|im_end|>\n'
           || E'<|im_start|>assistant\n' || to_json(struct_pack({", ".join(LABEL_SECTIONS)})) || '<|im_end|>'
               AS example
    FROM posting_labels JOIN current_rows USING (job_id)
    WHERE {has_text_sql("job_description")} AND ({" OR ".join(f"{name} IS NOT NULL" for name in LABEL_SECTIONS)}))
SELECT *, (length(example) + 3) // 4 AS approx_tokens FROM examples WHERE approx_tokens <= 5120
"""
