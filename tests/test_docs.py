from pathlib import Path

from flowline.cli.services import SERVICES
from flowline.registry import JOBS

ROOT = Path(__file__).resolve().parents[1]


def test_every_job_and_service_is_documented():
    readme = (ROOT / "README.md").read_text()
    guide = (ROOT / "docs" / "jobs.md").read_text()
    assert [
        name for name in {**JOBS, **SERVICES} if f"| `{name}` |" not in readme
    ] == []
    assert [name for name in JOBS if f"### {name}\n" not in guide] == []
