"""DuckDB SQL for the model-independent row counts of a release."""

from holdfast.plans.ingestion_sql import RAW_ZONE
from holdfast.plans.inputs_sql import LABEL

RELEASE_COUNTS = f"""
WITH loaded AS (SELECT * EXCLUDE (file_id, line_no) FROM ({RAW_ZONE}))
SELECT (SELECT count(*) FROM loaded) AS n_loaded, count({LABEL}) AS n_labelled, (n_labelled + 4) // 5 AS n_test
FROM (SELECT DISTINCT * FROM loaded)"""
