"""Jobs that checkpoint also run in a session without a checkpoint folder."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path


def test_emission_intensity_without_checkpoint_setting(sf001):
    code = (
        "import sys; from agrolens.session import build_session; from agrolens.plans import emissions\n"
        "rows = emissions.emission_intensity(build_session('local[2]', shuffle_partitions=2), sys.argv[1]).count()\n"
        "assert rows > 0"
    )
    root = Path(__file__).parent.parent
    run = subprocess.run([sys.executable, "-c", code, sf001], cwd=root, env=os.environ | {"PYTHONPATH": str(root)},
                         capture_output=True, text=True, timeout=300)
    assert run.returncode == 0, run.stderr[-2000:]
