"""Registry of built-in jobs: the public functions of each package's `jobs` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = (
    "bronze",
    "silver",
    "plans",
    "gold",
    "semantic",
    "quality",
    "network",
    "models",
    "streaming",
)


def get_package_jobs(package: str) -> dict[str, Callable[..., DataFrame]]:
    """Return a package's jobs by name. Each takes a session, a data directory and any options."""
    module = import_module(f"meterline.{package}.jobs")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name, in package order starting with bronze."""
    return {
        name: job
        for package in PACKAGES
        for name, job in get_package_jobs(package).items()
    }
