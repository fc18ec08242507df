"""The command-line entry point runs a job in its own Spark session."""

import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

DUMP = """<mediawiki>
  <page><title>Oak</title><revision><text>[[Elm]] [[Ash|ash tree]]</text></revision></page>
  <page><title>Elm</title><revision><text>[[Oak]]</text></revision></page>
</mediawiki>
"""


def test_dump_to_edges_command(scratch):
    os.makedirs(f"{scratch}/dump")
    with open(f"{scratch}/dump/part.xml", "w") as f:
        f.write(DUMP)
    env = dict(os.environ, PYTHONPATH=ROOT)
    subprocess.run(
        [sys.executable, "-m", "linkrank", "dump-to-edges", f"{scratch}/dump", f"{scratch}/edges"],
        check=True, env=env, cwd=scratch, timeout=600, capture_output=True,
    )
    lines = []
    for name in sorted(os.listdir(f"{scratch}/edges")):
        if name.startswith("part-"):
            with open(f"{scratch}/edges/{name}") as f:
                lines += f.read().splitlines()
    assert sorted(lines) == ["Elm\toak", "Oak\tash", "Oak\telm"]
