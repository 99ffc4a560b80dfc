"""Run test modules in parallel pytest processes, each with its own Spark session.

Test queries are small and mostly sequential, so a single process leaves most cores idle.
Workers claim modules in a shared directory and write their reports there for the parent process.
"""

import json
import os
import pickle
import subprocess
import sys
import time
from itertools import groupby
from pathlib import Path

import pytest
from _pytest.runner import runtestprotocol


def add_options(parser: pytest.Parser) -> None:
    default = min(4, (os.cpu_count() or 1) // 2)
    parser.addoption(
        "--workers", type=int, default=default, help="test modules to run at a time"
    )
    parser.addoption(
        "--work-in", type=Path, help="the folder from which a worker takes modules"
    )


def run_modules(session: pytest.Session) -> bool | None:
    """Run the tests and return True, or return None to fall back to pytest's default loop."""
    config = session.config
    if work_dir := config.getoption("work_in", None):
        return _run_worker(session, work_dir)
    modules = [
        list(items) for _, items in groupby(session.items, lambda item: item.path)
    ]
    modules.sort(key=lambda items: not items[0].get_closest_marker("slow"))
    num_workers = min(config.getoption("workers", 1), len(modules))
    if (
        num_workers < 2
        or session.testsfailed
        or config.option.collectonly
        or config.option.usepdb
    ):
        return None

    work_dir = config._tmp_path_factory.mktemp("workers")
    (work_dir / "plan").write_text(
        json.dumps([[item.nodeid for item in items] for items in modules])
    )
    command = [sys.executable, "-m", "pytest", *(items[0].path for items in modules)]
    command += [
        f"--work-in={work_dir}",
        f"--tb={config.option.tbstyle}",
        "-p",
        "no:cacheprovider",
    ]
    command += [f"--rootdir={config.rootpath}"]
    workers = [
        subprocess.Popen(
            [*command, f"--basetemp={work_dir}/tmp{worker_id}"],
            stdout=subprocess.DEVNULL,
        )
        for worker_id in range(num_workers)
    ]
    try:
        _relay_worker_reports(
            session,
            {work_dir / f"{index}/reports" for index in range(len(modules))},
            workers,
        )
    finally:
        for worker in workers:
            worker.terminate()
            worker.wait()
    return True


def _relay_worker_reports(
    session: pytest.Session, pending_paths: set[Path], workers: list[subprocess.Popen]
) -> None:
    config = session.config
    while pending_paths:
        time.sleep(0.5)
        all_exited = all(worker.poll() is not None for worker in workers)
        for path in [path for path in pending_paths if path.exists()]:
            pending_paths.remove(path)
            for data in pickle.loads(path.read_bytes()):
                report = config.hook.pytest_report_from_serializable(
                    config=config, data=data
                )
                config.hook.pytest_runtest_logreport(report=report)
        if pending_paths and all_exited:
            session.shouldfail = (
                f"the workers ended without reports on {len(pending_paths)} modules"
            )
        if session.shouldfail:
            raise session.Failed(session.shouldfail)


def _run_worker(session: pytest.Session, work_dir: Path) -> bool:
    config = session.config
    items_by_id = {item.nodeid: item for item in session.items}
    modules = [
        [items_by_id[node_id] for node_id in ids]
        for ids in json.loads((work_dir / "plan").read_text())
    ]
    for index, items in enumerate(modules):
        try:
            (claim_dir := work_dir / str(index)).mkdir()
        except FileExistsError:
            continue
        reports = []
        # Pass the session as the final `nextitem` so only session fixtures outlive the module.
        for item, next_item in zip(items, [*items[1:], session]):
            for report in runtestprotocol(item, log=False, nextitem=next_item):
                reports.append(
                    config.hook.pytest_report_to_serializable(
                        config=config, report=report
                    )
                )
        (claim_dir / "partial").write_bytes(pickle.dumps(reports))
        (claim_dir / "partial").rename(claim_dir / "reports")
    return True
