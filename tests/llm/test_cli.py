"""Tests for the CLI, using a synthetic conversation."""

import pytest
from pyspark.errors import AnalysisException

from gridlake.llm.cli import main
from tests.support import make_df, collect_sorted_rows


def test_query_writes_result_and_fails_if_output_exists(spark, tmp_path):
    turns_df = make_df(
        spark,
        "conv_id bigint, turn int, role string, text string",
        [(1, 0, "user", "Hi")],
    )
    turns_df.write.parquet(f"{tmp_path}/conversations.parquet")
    argv = [
        "formatted_conversations",
        "--data",
        str(tmp_path),
        "--out",
        f"{tmp_path}/out",
    ]
    main(argv)
    with pytest.raises(AnalysisException, match="already exists"):
        main(argv)
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out"), "text") == [
        ("<s><|role|>user<|content|>Hi</s>",)
    ]
