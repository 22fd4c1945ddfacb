"""Test the models against their baselines on held-out rows, and after a save/load round trip."""

from __future__ import annotations

import json

import numpy as np
import pyarrow.parquet as pq
import pytest

from feedforge.models import (
    article_category,
    column_mapping,
    loan_duration,
    usage_segments,
    write_off,
)
from feedforge.sources.archive import Archive
from tests.archives import create_df, make_file_rows, listed, write_archive
from tests.comparing import run_sql, assert_rows_equal, collect_rows


def scores(output_dir):
    return json.loads((output_dir / "scores.json").read_text())


def test_article_category_model_beats_first_word_baseline(spark, sample, tmp_path):
    predictions = collect_rows(
        article_category.article_category_model(spark, sample, output=str(tmp_path))
    )
    held_out = run_sql(
        sample,
        """
        WITH lines AS (
            SELECT *, split_part(@label(description_article_cb), ' ', 1) AS word,
                   coalesce(cat_article_cb IS NOT NULL AND date_cb < DATE '2025-01-01', false) AS trains
            FROM cb_current WHERE description_article_cb IS NOT NULL
        ), usual AS (
            SELECT word, first(cat_article_cb ORDER BY n DESC, cat_article_cb) AS guess
            FROM (SELECT word, cat_article_cb, count(*) AS n FROM lines WHERE trains GROUP BY ALL) GROUP BY word
        )
        SELECT file_id, row_no, cat_article_cb, coalesce(guess, (SELECT mode(cat_article_cb) FROM lines WHERE trains))
        FROM lines LEFT JOIN usual USING (word) WHERE NOT trains
        """,
    )
    assert_rows_equal([row[:3] for row in predictions], [row[:3] for row in held_out])
    model_accuracy, baseline_accuracy = (
        np.mean([row[2] == row[3] for row in rows if row[2]])
        for rows in (predictions, held_out)
    )
    assert model_accuracy > baseline_accuracy
    assert (scores(tmp_path)["model"], scores(tmp_path)["baseline"]) == pytest.approx(
        (model_accuracy, baseline_accuracy)
    )

    inference_df = article_category.with_description_key(
        spark.sql("SELECT 'PLAQ. de frein' AS description_article_cb")
    )
    assert (
        article_category.ArticleCategoryModel.load(f"{tmp_path}/model")
        .predict(inference_df)
        .first()
        .predicted
        == "FREINAGE"
    )


def test_write_off_model_beats_rate_by_document_type_baseline(spark, sample, tmp_path):
    predictions = collect_rows(
        write_off.write_off_model(spark, sample, output=str(tmp_path))
    )
    held_out = run_sql(
        sample,
        """
        WITH claims AS (
            SELECT ref_sin, CASE lower(epave) WHEN 'oui' THEN 1 WHEN 'non' THEN 0 END AS outcome,
                   IF(date_sin < DATE '2025-01-01', outcome, NULL) AS known, @label(documents_de_bases) AS papers
            FROM sin_current
        )
        SELECT ref_sin, outcome, coalesce(avg(known) OVER (PARTITION BY papers), avg(known) OVER ())
        FROM claims QUALIFY known IS NULL
        """,
    )
    assert_rows_equal([row[:2] for row in predictions], [row[:2] for row in held_out])
    model_brier, baseline_brier = (
        np.mean([(p - y) ** 2 for _, y, p in rows if y is not None])
        for rows in (predictions, held_out)
    )
    assert model_brier < baseline_brier and all(0 <= row[2] <= 1 for row in predictions)
    assert (scores(tmp_path)["model"], scores(tmp_path)["baseline"]) == pytest.approx(
        (model_brier, baseline_brier)
    )

    cases = [
        ("Parking Nord", "Déclaration simple", None, None),
        ("Autoroute A1", "Procès-verbal", None, None),
    ]
    inference_df = write_off.with_claim_features(
        create_df(spark, cases, "a string, b string, c date, d date").toDF(
            *write_off.INPUT_COLUMNS
        )
    )
    minor_claim, severe_claim = (
        write_off.WriteOffModel.load(f"{tmp_path}/model")
        .predict(inference_df)
        .collect()
    )
    assert minor_claim.probability < 0.1 < 0.3 < severe_claim.probability


def test_loan_duration_model_is_no_worse_than_median_by_reason_baseline(
    spark, sample, tmp_path
):
    predictions = collect_rows(
        loan_duration.replacement_duration_model(spark, sample, output=str(tmp_path))
    )
    held_out = run_sql(
        sample,
        """
        WITH loans AS (
            SELECT reference_rl, IF(nbr_jours_rl > 0, nbr_jours_rl, NULL) AS actual,
                   IF(date_debut_rl < DATE '2025-01-01', actual, NULL) AS known, @label(motif_rl) AS motive
            FROM rl_current
        )
        SELECT reference_rl, actual, coalesce(median(known) OVER (PARTITION BY motive), median(known) OVER ())
        FROM loans QUALIFY known IS NULL
        """,
    )
    assert_rows_equal([row[:2] for row in predictions], [row[:2] for row in held_out])
    model_mae, baseline_mae = (
        np.mean([abs(predicted - actual) for _, actual, predicted in rows if actual])
        for rows in (predictions, held_out)
    )
    assert model_mae <= baseline_mae and all(row[2] > 0 for row in predictions)
    assert (scores(tmp_path)["model"], scores(tmp_path)["baseline"]) == pytest.approx(
        (model_mae, baseline_mae)
    )

    inference_df = loan_duration.with_loan_reason(
        spark.sql(
            "SELECT explode(array('Sinistre', 'sinsitre', 'Sinistre grave')) AS motif_rl"
        )
    )
    predictions_df = loan_duration.LoanDurationModel.load(
        spark, f"{tmp_path}/model"
    ).predict(inference_df)
    assert len({row.predicted_days for row in predictions_df.collect()}) == 1


def test_usage_segments_form_compact_clusters(spark, sample, tmp_path):
    segments_df = usage_segments.vehicle_usage_segments(
        spark, sample, output=str(tmp_path)
    )
    expected_usage = run_sql(
        sample,
        """
        SELECT imm_norm, (last(km ORDER BY date_ds, km) - first(km ORDER BY date_ds, km))
                         / nullif(max(date_ds) - min(date_ds), 0) AS km_per_day, count(*)
        FROM ds_orders WHERE imm_norm NOTNULL AND date_ds NOTNULL AND km NOTNULL GROUP BY imm_norm HAVING km_per_day > 0
        """,
    )
    assert_rows_equal(segments_df.drop("segment"), expected_usage)

    matrix = np.array([row[1:] for row in collect_rows(segments_df)])
    log_features = np.log(matrix[:, :2])
    segments = matrix[:, 2].astype(int)
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(segments) == {0, 1, 2, 3}
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(4)]
    )
    assert (
        np.mean(
            ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == segments
        )
        >= 0.95
    )
    assert ((points - centroids[segments]) ** 2).sum() <= (points**2).sum() / 2

    loaded_model = usage_segments.UsageSegmentModel.load(spark, f"{tmp_path}/model")
    assert_rows_equal(
        loaded_model.predict(segments_df.drop("segment")), collect_rows(segments_df)
    )


def test_column_mapping_model_beats_value_overlap_baseline(spark, sample, tmp_path):
    predictions_df = column_mapping.column_mapping_model(
        spark, sample, output=str(tmp_path)
    )
    held_out = run_sql(
        sample,
        """
        SELECT DISTINCT feed, file_id, position, column_name
        FROM sheet_cells JOIN accepted_files f USING (file_id) LEFT JOIN column_bindings USING (feed, file_id, position)
        WHERE row_no > f.header_row AND @clean(raw_cell) NOTNULL AND (column_name ISNULL OR month(modified_time) >= 4)
        """,
    )
    assert_rows_equal(predictions_df.drop("predicted"), held_out)
    accuracy = np.mean(
        [
            label == predicted
            for *_, label, predicted in collect_rows(predictions_df)
            if label
        ]
    )
    assert (
        scores(tmp_path)["model"] == pytest.approx(accuracy)
        and accuracy > scores(tmp_path)["baseline"] > 0.8
    )

    unlabelled_df = column_mapping.get_distinct_column_values(
        Archive(spark, sample)
    ).drop("bound_to")
    reloaded_predictions_df = column_mapping.ColumnMappingModel.load(
        spark, f"{tmp_path}/model"
    ).predict(unlabelled_df)
    assert set(collect_rows(predictions_df.drop("bound_to"))) <= set(
        collect_rows(reloaded_predictions_df)
    )


def test_held_out_labels_do_not_leak(spark, sample, tmp_path):
    predictions = collect_rows(write_off.write_off_model(spark, sample).drop("label"))
    held_out_keys = set(
        run_sql(
            sample,
            "SELECT file_id, row_no FROM sin_typed WHERE date_sin ISNULL OR year(date_sin) >= 2025",
        )
    )
    claims, export_files = (
        pq.read_table(f"{sample}/{name}.parquet").to_pylist()
        for name in ("claim_rows", "export_files")
    )
    relabelled_claims = [
        (
            {**row, "epave": "Oui"}
            if (row["file_id"], row["row_no"]) in held_out_keys
            else row
        )
        for row in claims
    ]
    relabelled_archive = write_archive(
        tmp_path, export_files=export_files, claim_rows=relabelled_claims
    )
    assert_rows_equal(
        write_off.write_off_model(spark, relabelled_archive).drop("label"), predictions
    )


@pytest.mark.parametrize(
    ("day", "category", "days"), [("2025-03-01", None, None), ("2024-03-01", "C", 3.0)]
)
def test_models_handle_zero_or_one_training_row(spark, tmp_path, day, category, days):
    archive = write_archive(
        tmp_path,
        export_files=[listed(1, "bc rl sin.xlsx", "2025-06-01")],
        purchase_lines=make_file_rows(
            1,
            {
                "num_bc": "1",
                "description_article_cb": "a",
                "cat_article_cb": "C",
                "date_cb": day,
            },
            {"num_bc": "2", "description_article_cb": "؟"},
        ),
        replacement_rows=make_file_rows(
            1,
            {"reference_rl": "1", "nbr_jours_rl": "3", "date_debut_rl": day},
            {"reference_rl": "2"},
        ),
        claim_rows=make_file_rows(
            1, {"ref_sin": "1", "epave": "NON", "date_sin": day}, {"ref_sin": "2"}
        ),
    )
    assert (
        article_category.article_category_model(spark, archive)
        .where("row_no = 1")
        .first()
        .predicted
        == category
    )
    assert (
        loan_duration.replacement_duration_model(spark, archive).first().predicted_days
        == days
    )
    assert 0 < write_off.write_off_model(spark, archive).first().probability <= 0.5


def test_models_do_not_truncate_text_features(spark):
    articles = [
        ("Kit de remplacement transmission", "gears"),
        ("Kit de remplacement transpondeur", "keys"),
    ]
    articles_df = article_category.with_description_key(
        create_df(
            spark, articles, "description_article_cb string, cat_article_cb string"
        )
    )
    assert_rows_equal(
        article_category.ArticleCategoryModel.fit(articles_df)
        .predict(articles_df)
        .select("description_article_cb", "predicted"),
        articles,
    )

    claims = [
        ("Sortie vers autoroute", None, None, None, 1),
        ("Sortie vers parking", None, None, None, 0),
    ] * 20
    claims_df = write_off.with_claim_features(
        create_df(spark, claims, "a string, b string, c date, d date, e int").toDF(
            *write_off.INPUT_COLUMNS, "label"
        )
    )
    assert all(
        abs(row.probability - row.label) < 0.2
        for row in write_off.WriteOffModel.fit(claims_df).predict(claims_df).collect()
    )
