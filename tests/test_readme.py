import re
from pathlib import Path


def test_readme_example_runs(spark, sample_dir, tmp_path, capsys):
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    (example,) = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    exec(example, {"spark": spark, "data": sample_dir, "shared": tmp_path})
    assert "superseded" in capsys.readouterr().out
