"""Test the corpus jobs through the CLI. The chat turn and the credential are synthetic."""

import runpy
import sys

import pandas as pd
import pytest

from newsgauge.llm.queries import STORE_TOKENIZER
from newsgauge.llm.tokens import resolve_tokenizer_path

TEXT = "My token=abcdefg"


@pytest.mark.parametrize(
    "job, source, target, options, column, expected",
    [
        (
            "build_training_sequences",
            "documents-path",
            "sequences-path",
            ["--end-id=0"],
            "sequence_id",
            [0],
        ),
        (
            "build_token_store",
            "documents-path",
            "store-folder",
            ["--end-id=0"],
            "n_documents",
            [2],
        ),
        (
            "cut_repeated_passages",
            "documents-path",
            "cleaned-path",
            ["--window-words=2"],
            "text",
            ["", TEXT],
        ),
        ("build_chat_texts", "log-path", "texts-path", [], "copies", [2]),
        ("scan_file_history", "history-path", "ledger-folder", [], "revision", [1, 2]),
    ],
)
def test_job_runs_from_cli(
    spark, tmp_path, monkeypatch, job, source, target, options, column, expected
):
    input_data = {
        **dict.fromkeys(["doc_id", "conv_id", "revision"], [1, 2]),
        "turn": 0,
        "role": "user",
        "path": "a",
    }
    pd.DataFrame({**input_data, "text": TEXT}).to_parquet(tmp_path / "input")
    tokenizer_args = (
        [f"--tokenizer-path={resolve_tokenizer_path(STORE_TOKENIZER)}"]
        if "--end-id=0" in options
        else []
    )
    path_args = [f"--{source}={tmp_path}/input", f"--{target}={tmp_path}/target"]
    monkeypatch.setattr(
        sys,
        "argv",
        [
            "llm",
            f"--output={tmp_path}/result",
            job,
            *path_args,
            *options,
            *tokenizer_args,
        ],
    )
    runpy.run_module("newsgauge.llm", run_name="__main__")
    assert sorted(pd.read_parquet(tmp_path / "result")[column]) == expected
