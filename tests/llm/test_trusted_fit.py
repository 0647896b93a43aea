"""Test fitting the quality model with a very large set of trusted document IDs. All texts are synthetic."""

import pytest

from careloom.llm.quality import fit_log_ratios
from tests.llm.texts import make_documents_df


@pytest.mark.parametrize("listed", [600_000, 1_100_000])
def test_fit_uses_all_trusted_documents_with_large_id_list(spark, listed):
    docs_df = make_documents_df(
        spark, ((doc_id, f"word{doc_id} and more") for doc_id in range(-50, 50))
    )
    expected = fit_log_ratios(docs_df, spark.range(50).toDF("doc_id"))
    assert expected.any()
    assert (
        fit_log_ratios(docs_df, spark.range(listed).toDF("doc_id")).tolist()
        == expected.tolist()
    )
