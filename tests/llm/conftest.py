import pytest

from tests.llm.corpus import assert_no_python_udfs
from trackledger.sources.scratch import Scratch


@pytest.fixture
def jvm_only(monkeypatch):
    """Fail the test if any intermediate DataFrame that an operator materializes uses a Python UDF."""
    original_keep = Scratch.keep

    def checked_keep(scratch, df):
        assert_no_python_udfs(df)
        return original_keep(scratch, df)

    monkeypatch.setattr(Scratch, "keep", checked_keep)
