"""Pieces of DuckDB SQL that the statements beside the queries share."""

from trinket.vocabulary import FEATURE_DIMS, MISSING_MARKERS

MISSING_MARKERS_SQL_LIST = (
    "(" + ", ".join(f"'{marker}'" for marker in MISSING_MARKERS) + ")"
)


def cleaned(*columns: str) -> str:
    """Select-list entries that turn the columns' missing markers into nulls."""
    return ", ".join(
        f"CASE WHEN {c} NOT IN {MISSING_MARKERS_SQL_LIST} THEN {c} END AS {c}"
        for c in columns
    )


CATALOG_CTE = f"""catalog AS (
    SELECT product_id, {cleaned("gender")}, article_type,
        {cleaned("base_colour", "season", "model_year", "display_name")}
    FROM styles WHERE product_id NOT IN {MISSING_MARKERS_SQL_LIST} AND article_type NOT IN {MISSING_MARKERS_SQL_LIST})"""

ACCESSORIES_CTE = f"""{CATALOG_CTE},
accessories AS (SELECT * FROM catalog WHERE article_type IN (FROM accessory_types))"""

LABEL_DICTIONARY_CTE = """dictionary AS (
    SELECT article_type, (row_number() OVER (ORDER BY article_type) - 1)::INT AS label_idx,
        (count(*) OVER ())::INT AS num_classes
    FROM (SELECT DISTINCT article_type FROM split_rows WHERE split_name = 'train'))"""

EXPECTED_FILES_CTE = """wanted AS (
    SELECT *, replace(article_type, '/', '_') AS category_dir,
        category_dir || '/' || product_id || '.jpg' AS inner_path,
        'images/' || product_id || '.jpg' AS source_path
    FROM split_rows)"""

_WIDTH_WHEN_CLAUSES = " ".join(
    f"WHEN '{name}' THEN {width}" for name, width in FEATURE_DIMS.items()
)

VECTOR_STATUS_CTE = f"""judged AS (
    SELECT *, CASE WHEN features IS NULL THEN 'no_vector'
        WHEN len(features) <> CASE backbone {_WIDTH_WHEN_CLAUSES} END THEN 'wrong_width'
        WHEN len([x FOR x IN features IF isfinite(x)]) < len(features) THEN 'not_finite'
        ELSE 'sound' END AS verdict
    FROM image_features)"""

LATEST_VALID_VECTORS_CTE = f"""{VECTOR_STATUS_CTE},
vectors AS (
    SELECT product_id, backbone, extracted_at, features FROM judged WHERE verdict = 'sound'
    QUALIFY row_number() OVER (PARTITION BY product_id, backbone ORDER BY extracted_at DESC) = 1)"""

OUTPUTS_CTE = """
usable AS (
    SELECT DISTINCT ON (run_id, epoch, split_name, sample_no) *,
        CASE WHEN len(logits) > 0 AND len([x FOR x IN logits IF isfinite(x)]) = len(logits)
            THEN logits::DOUBLE[] END AS z
    FROM logit_log),
weighted AS (SELECT *, [exp(x - list_max(z)) FOR x IN z] AS weights FROM usable),
outputs AS (
    SELECT run_id, epoch, split_name, sample_no, product_id, label_idx, logged_at,
        [w / list_sum(weights) FOR w IN weights] AS probs,
        list_position(z, list_max(z)) - 1 AS predicted_idx,
        100 / list_sum(weights) AS confidence,
        CASE WHEN label_idx >= 0 THEN list_max(z) - z[label_idx::BIGINT + 1] END AS margin,
        margin + ln(list_sum(weights)) AS loss,
        CASE WHEN margin IS NOT NULL THEN predicted_idx = label_idx END AS is_correct
    FROM weighted)"""

EPOCHS_CTE = """epochs AS (
    SELECT * FROM epoch_log
    QUALIFY row_number() OVER (
        PARTITION BY run_id, phase, phase_epoch ORDER BY logged_at DESC) = 1)"""

RUNS_CTE = """runs AS (
    SELECT run_id, count(*) AS epochs_logged,
        greatest(0, max(val_acc) FILTER (phase = 2 AND NOT isnan(val_acc))) AS best_val_acc,
        last(phase ORDER BY phase, phase_epoch) AS last_phase,
        last(phase_epoch ORDER BY phase, phase_epoch) AS last_phase_epoch,
        last(val_acc ORDER BY phase, phase_epoch) AS last_val_acc
    FROM epochs GROUP BY run_id)"""

LR_SCHEDULE_CTE = """
tuning AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY phase_epoch) AS step
    FROM epochs WHERE phase = 2),
schedule(run_id, step, phase_epoch, best, bad_epochs, lr_used, lr_next) AS (
    SELECT DISTINCT run_id, 0::BIGINT, NULL::INT, '-inf'::DOUBLE, 0, NULL::DOUBLE, 0.001::DOUBLE
    FROM epochs
    UNION ALL
    SELECT run_id, step, phase_epoch, if(improved, val_acc, best),
        if(improved, 0, (bad_epochs + 1) % 3), lr_next,
        if(NOT improved AND bad_epochs = 2 AND lr_next / 2 > 1e-8, lr_next / 2, lr_next)
    FROM (
        SELECT t.*, s.best, s.bad_epochs, s.lr_next,
            coalesce(NOT isnan(t.val_acc) AND t.val_acc > s.best * 1.0001, false) AS improved
        FROM schedule s JOIN tuning t ON t.run_id = s.run_id AND t.step = s.step + 1))"""
