import re
from functools import partial
from pathlib import Path

import pytest

from fitloom import llm
from fitloom.jobs.outputs import read_output
from fitloom.llm.__main__ import main
from fitloom.llm.sharding import read_shards
from fitloom.llm.token_files import read_token_files
from tests.support import column

TABLES = "exact_groups", "remove_repeated_passages", "fill_in_middle"
READERS = {
    "tokens": read_token_files,
    "shards": read_shards,
    **{name: partial(read_output, name=name) for name in TABLES},
}


def test_readme_python_example_runs(spark, tables):
    readme = Path(llm.__file__).with_name("README.md").read_text(encoding="utf-8")
    (example,) = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    namespace = {"spark": spark, "data_dir": tables}
    exec(example, namespace)
    assert max(map(len, column(namespace["sequences"], "ids"))) == 4 * 1024


@pytest.mark.parametrize("command", READERS)
def test_cli_command_writes_every_document(spark, tables, corpus, output, command):
    main([command, tables, output])
    assert sorted(column(READERS[command](spark, output), "doc_id")) == [
        doc_id for doc_id, _ in corpus
    ]
