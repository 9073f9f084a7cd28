"""Tests for landing zone files. All exports, including the malformed ones, are synthetic."""

import csv
import io
import random
import re
import zlib

import pyarrow.parquet as pq
import pytest
from newsloom.schema import STORED_ARTICLES_SCHEMA
from newsloom.session import defaults
from newsloom.sources import file_tree
from newsloom.sources.file_tree import write_file_tree
from tests.support import rows, table, values, write_tree

VALID_CSV = "title,url\nt,u\n"
VALIDATION_CASES = {
    "a/good.csv": (VALID_CSV, "ok", 1),
    "a/b/c/no final break.csv": ("title,url\r\nt,u", "ok", 1),
    "a/mark.csv": ('\ufeff"title",url\n\n\r\n"two\n\nlines",u\nshort\n \n', "ok", 3),
    "a/inch.csv": ('title,url\na 5" disk,u\nnext,v\n', "ok", 2),
    "_incoming/.x.csv": (VALID_CSV, "ok", 1),
    "day=1/10:30 [50%+] é#?.csv": (VALID_CSV, "ok", 1),
    "day=2/a+b %20{x}.csv": (VALID_CSV, "ok", 1),
    "zero.csv": ("", "empty", 0),
    "a/header.csv": ("title,url\r\n\r\n", "no_rows", 0),
    "a/blank.csv": ("\n", "broken", 0),
    "a/only mark.csv": ("\ufeff", "broken", 0),
    "a/wide.csv": (VALID_CSV + "t,u,\n", "broken", 0),
    "a/open.csv": (VALID_CSV + 't,"u""\nt,u\n', "broken", 0),
    "a/open header.csv": ('title,"url', "broken", 0),
    "a/cleaned_news.csv": (VALID_CSV, "old_output", 0),
    "old_combined.csv": ("", "old_output", 0),
    "a/x.csv.tmp": (VALID_CSV, "ignored", 0),
    "a/X.CSV": (VALID_CSV, "ignored", 0),
    "_SUCCESS": ("", "ignored", 0),
}


def test_listing_is_parallelized_with_single_top_level_directory(
    spark, tmp_path, monkeypatch
):
    paths = sorted(
        f"top/{month}/{day}/x.csv" for month in range(30) for day in range(2)
    )
    monkeypatch.setattr(file_tree, "FOLDERS_AHEAD", 1)
    listing_df = file_tree.list_files_recursive(
        spark, write_tree(tmp_path, dict.fromkeys(paths, ""))
    )
    assert values(listing_df, "file_path") == paths
    files_per_task = [
        pq.read_table(file)["n_bytes"].drop_null().length()
        for file in listing_df.inputFiles()
    ]
    assert spark.sparkContext.defaultParallelism == 1 or max(
        files_per_task
    ) < 0.7 * len(paths)


def test_write_file_tree_preserves_bytes_and_rejects_path_traversal(spark, tmp_path):
    schema = "file_path string, content string"
    write_file_tree(
        table(spark, schema, [("a b/x.csv.gz", "\ufeffé\r\n")]), str(tmp_path / "tree")
    )
    assert (tmp_path / "tree/a b/x.csv.gz").read_bytes() == "\ufeffé\r\n".encode()
    with pytest.raises(Exception, match="leads out of the tree"):
        write_file_tree(
            table(spark, schema, [("../escaped.csv", "x")]), str(tmp_path / "tree")
        )
    assert not (tmp_path / "escaped.csv").exists()
