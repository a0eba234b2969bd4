import subprocess
import sys

from tunestar.jobs import JOBS


def test_every_job_is_listed_with_a_description():
    out = subprocess.run([sys.executable, "-m", "tunestar", "list"], capture_output=True, text=True, check=True,
                         cwd=__file__.rsplit("/tests/", 1)[0]).stdout
    assert len(out.splitlines()) == len(JOBS) >= 70
    assert all(len(line.split(None, 1)) == 2 for line in out.splitlines())


def test_run_prints_a_result(data_dir, tmp_path):
    out = subprocess.run([sys.executable, "-m", "tunestar", "run", "top_songs", f"{data_dir}/sf0.001", "--show", "3"],
                         capture_output=True, text=True, check=True, cwd=__file__.rsplit("/tests/", 1)[0]).stdout
    assert "plays" in out and "only showing top 3 rows" in out


def test_explain_prints_the_plan(data_dir):
    out = subprocess.run([sys.executable, "-m", "tunestar", "explain", "top_songs", f"{data_dir}/sf0.001"],
                         capture_output=True, text=True, check=True, cwd=__file__.rsplit("/tests/", 1)[0]).stdout
    assert "Physical Plan" in out and "PushedFilters" in out
