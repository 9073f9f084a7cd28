import pytest

from newsloom.cli import main
from tests.support import values


def test_help_lists_the_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "train_country_model" in capsys.readouterr().out


def test_accepts_filter_fields_as_separate_options(spark, data_dir, tmp_path, capsys):
    options = [
        "--countries",
        "Iran",
        "China",
        "--search",
        "",
        "--start",
        "2026-04-01",
        "--out-dir",
        str(tmp_path),
    ]
    main(["explore_dashboard", data_dir, *options], spark)
    listing_df = spark.read.parquet(f"{tmp_path}/listing")
    assert set(values(listing_df, "country")) == {"China", "Iran"}
    assert {timestamp.month for timestamp in values(listing_df, "published_at")} == {4}
    assert "articles" in capsys.readouterr().out
