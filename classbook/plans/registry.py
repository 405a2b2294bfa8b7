"""Every runnable job by name, for the command line."""

from __future__ import annotations

from classbook.plans import (batch, catalog_jobs, change_jobs, member_jobs, schedule_jobs, staff_jobs,
                             stream_jobs)

_MODULES = [schedule_jobs, staff_jobs, catalog_jobs, member_jobs, change_jobs, stream_jobs]


def jobs() -> dict:
    """Job name (the function name without ``_job``) to the function taking (spark, tables_dir)."""
    found = {}
    for module in _MODULES:
        for name in dir(module):
            if name.endswith("_job") and callable(getattr(module, name)):
                found[name[:-4]] = getattr(module, name)
    found["apply_request_batch"] = batch.apply_request_batch_job
    return dict(sorted(found.items()))
