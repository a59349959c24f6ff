"""Network scoring, score-vector and regression-pair jobs against DuckDB."""

from __future__ import annotations

import pytest

from kiln.plans import digit_network as dn
from kiln.plans import feed_tables as ft
from kiln.plans import line_network as ln
from kiln.plans import score_tables as st
from tests.oracle import assert_same

CASES = [
    ("mlp_score", dn.mlp_score, dn.MLP_SCORE_SQL),
    ("accuracy_by_label", dn.accuracy_by_label, dn.ACCURACY_BY_LABEL_SQL),
    ("confusion_counts", dn.confusion_counts, dn.CONFUSION_COUNTS_SQL),
    ("writer_accuracy", dn.writer_accuracy, dn.WRITER_ACCURACY_SQL),
    ("prediction_preview", dn.prediction_preview, dn.PREDICTION_PREVIEW_SQL),
    ("epoch_metrics", dn.epoch_metrics, dn.EPOCH_METRICS_SQL),
    ("label_review_candidates", dn.label_review_candidates, dn.LABEL_REVIEW_CANDIDATES_SQL),
    ("weights_save_reload", dn.weights_save_reload, dn.WEIGHTS_SAVE_RELOAD_SQL),
    ("softmax_scores", st.softmax_scores, st.SOFTMAX_SCORES_SQL),
    ("argmax_scores", st.argmax_scores, st.ARGMAX_SCORES_SQL),
    ("cross_entropy_loss", st.cross_entropy_loss, st.CROSS_ENTROPY_LOSS_SQL),
    ("regression_pairs_clean", ln.regression_pairs_clean, ln.REGRESSION_PAIRS_CLEAN_SQL),
    ("linear_pairs", ln.linear_pairs, ln.LINEAR_PAIRS_SQL),
    ("repeat_epochs", ln.repeat_epochs, ln.REPEAT_EPOCHS_SQL),
    ("line_mlp_score", ln.line_mlp_score, ln.LINE_MLP_SCORE_SQL),
    ("mean_squared_error", ln.mean_squared_error, ln.MEAN_SQUARED_ERROR_SQL),
    ("reshape_tensor", ft.reshape_tensor, ft.RESHAPE_TENSOR_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, sf_small, odd_dir, name, job, sql):
    for tables in (sf_small, odd_dir):
        assert_same(job(spark, tables), tables, sql, digits=8)
