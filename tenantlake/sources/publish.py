"""Commit multiple renames atomically, even if the process crashes partway through.

The renames are first recorded in a *pending* file, a write-ahead log whose creation is the commit
point. Any process that finds this file waits for the writer, and completes the remaining renames
if the writer times out.
"""

from __future__ import annotations

import json
import time
from collections.abc import Mapping, Sequence

from py4j.protocol import Py4JJavaError

from tenantlake.sources.storage import Folder, parallel_map

# Timeout after which a writer is presumed to have failed.
PATIENCE_SECONDS = 30.0
SECONDS_PER_MOVE = 0.1

# Independent renames, as a mapping from source path to target path.
Moves = Mapping[str, str]


def publish(
    root: Folder, pending_path: str, receipt_path: str, phases: Sequence[Moves]
) -> None:
    """Log ``phases`` to the pending file, apply them in order, then move it to ``receipt_path``."""
    phases = [*phases, {pending_path: receipt_path}]
    parallel_map(
        root.ensure,
        {target.rpartition("/")[0] for moves in phases for target in moves.values()},
    )
    deadline = round(
        time.time() + PATIENCE_SECONDS + SECONDS_PER_MOVE * sum(map(len, phases))
    )
    root.create_text(pending_path, json.dumps({"deadline": deadline, "phases": phases}))
    for phase in phases:
        parallel_map(lambda move: root.rename(*move), phase.items())


def wait_for_pending_publish(root: Folder, pending_path: str) -> None:
    """Wait for any pending commit to finish, rolling it forward if its deadline has passed."""
    while root.exists(pending_path):
        try:
            pending_commit = json.loads(root.read_text(pending_path))
        except Py4JJavaError:
            if root.exists(pending_path):
                raise
            return
        if time.time() < pending_commit["deadline"]:
            time.sleep(0.1)
            continue
        for source, target in (
            move for phase in pending_commit["phases"] for move in phase.items()
        ):
            if root.exists(source) and not root.exists(target):
                root.move(source, target)
