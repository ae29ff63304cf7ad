from __future__ import annotations

from propensity.plans import recipes


def test_materializes_only_raw_profile_sample_and_overrides_codegen_limit(
    spark, tiny_dir, tmp_path, monkeypatch
):
    limit_key = "spark.sql.codegen.hugeMethodLimit"
    original_store = recipes.stored_briefly
    calls = []

    def spy_store(df, *args):
        calls.append((df.count(), spark.conf.get(limit_key)))
        return original_store(df, *args)

    monkeypatch.setattr(recipes, "stored_briefly", spy_store)
    original_limit = spark.conf.get(limit_key)
    report_df = recipes.campaign_to_model(
        spark, tiny_dir, str(tmp_path), c_values=[0.02]
    )
    assert calls == [
        (report_df.where("sample_name = 'profile'").first().row_count, "8000")
    ]
    assert spark.conf.get(limit_key) == original_limit
