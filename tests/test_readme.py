import re
from pathlib import Path


def test_readme_python_example_runs(spark, tables):
    (example,) = re.findall(
        r"```python\n(.*?)```",
        (Path(__file__).parents[1] / "README.md").read_text(),
        re.DOTALL,
    )
    namespace = {"spark": spark, "data_dir": tables}
    exec(example, namespace)
    assert namespace["run"].final.cost < namespace["run"].history[0].measured.cost
