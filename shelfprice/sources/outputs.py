"""Versioned output publishing, so that a rerun replaces results atomically.

An output folder holds numbered versions, ``v000001``, ``v000002`` and so on. A run writes the next
version and adds its completion marker last; the latest complete version is the current one. An
interrupted run therefore leaves the previous version current, on any file system. Nothing is ever
deleted, so cleanup of old versions is left to the storage retention policy. Concurrent writers to
the same folder are not supported.
"""

import logging
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if

from shelfprice.session import materialize
from shelfprice.sources.location import Location

log = logging.getLogger(__name__)

COMPLETE_MARKER = "_COMPLETE"


@contextmanager
def publish(folder: Location) -> Iterator[Location]:
    """Yield a new, empty version of ``folder`` and commit it if the block succeeds."""
    version = _get_version_location(
        folder, max(_list_version_numbers(folder), default=0) + 1
    )
    yield version
    (version / COMPLETE_MARKER).write_text("")
    log.info("published %s", version)


def list_published_versions(folder: Location) -> Iterator[Location]:
    """Yield the complete versions of ``folder``, newest first."""
    for number in sorted(_list_version_numbers(folder), reverse=True):
        version = _get_version_location(folder, number)
        if (version / COMPLETE_MARKER).exists():
            yield version


def is_published(folder: Location) -> bool:
    return next(list_published_versions(folder), None) is not None


def get_current_version(folder: Location) -> Location:
    """Return the latest complete version of ``folder``."""
    for version in list_published_versions(folder):
        return version
    raise FileNotFoundError(f"nothing has been published in {folder}")


def get_snapshot_and_change_paths(folder: Location) -> tuple[str | None, list[str]]:
    """Return the paths of the latest ``snapshot``, if any, and the ``changes`` published since."""
    change_paths = []
    for version in list_published_versions(folder):
        if (version / "snapshot").exists():
            return (version / "snapshot").path, change_paths
        change_paths.append((version / "changes").path)
    return None, change_paths


def write_csv(
    df: DataFrame, target: Location, partition_by: Sequence[str] = ()
) -> None:
    """Write CSV with a header, escaping quotes by doubling them and preserving whitespace."""
    df.write.partitionBy(*partition_by).csv(
        target.path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_submission(prices: DataFrame, version: Location) -> None:
    """Write ``sample_id,price`` to the ``submission`` folder of a version."""
    write_csv(prices.select("sample_id", "price"), version / "submission")


def publish_submission(prices: DataFrame, folder: Location) -> DataFrame:
    """Materialize ``prices``, publish them as a submission and log the fallback count."""
    prices = materialize(prices)
    with publish(folder) as version:
        write_submission(prices, version)
    total_count, fallback_count = prices.agg(
        count("*"), count_if("is_fallback")
    ).first()
    log.info(
        "wrote %d prices, of which %d are the fallback price",
        total_count,
        fallback_count,
    )
    return prices


def _list_version_numbers(folder: Location) -> list[int]:
    return [
        int(name[1:]) for name in folder.children() if re.fullmatch(r"v[0-9]{6,}", name)
    ]


def _get_version_location(folder: Location, number: int) -> Location:
    return folder / f"v{number:06d}"
