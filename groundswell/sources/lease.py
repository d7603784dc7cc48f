"""Lease-based locking that prevents concurrent long-running jobs on the same warehouse."""

import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager

from groundswell.sources.files import SequencedLog
from groundswell.sources.warehouse import Warehouse

_POLL_SECONDS = 1.0


class WarehouseBusyError(RuntimeError):
    """Raised on timeout while waiting for another run to release the warehouse lease."""


@contextmanager
def exclusive_run(
    warehouse: Warehouse, wait_seconds: float = 600, lease_seconds: float = 60
) -> Iterator[None]:
    """Hold the warehouse lease for the block, refreshing to the latest version once acquired.

    A heartbeat thread renews the lease, so it expires automatically if the run is killed. If a
    stalled holder resumes after losing the lease, its next commit fails with
    `ConcurrentCommitError`.
    """
    lease_log = SequencedLog(warehouse.files, f"{warehouse.root}/_leases")
    deadline = time.monotonic() + wait_seconds
    while not (lease_seq := _try_acquire_lease(lease_log, lease_seconds)):
        if time.monotonic() >= deadline:
            raise WarehouseBusyError(f"another run is writing to {warehouse.root}")
        time.sleep(_POLL_SECONDS)

    stop_event = threading.Event()

    def renew_lease() -> None:
        while not stop_event.wait(lease_seconds / 4):
            lease_log.rewrite(lease_seq, {"expires_at": time.time() + lease_seconds})

    heartbeat_thread = threading.Thread(
        target=renew_lease, name="warehouse-lease", daemon=True
    )
    heartbeat_thread.start()
    try:
        warehouse.refresh()
        yield
    finally:
        stop_event.set()
        heartbeat_thread.join()
        lease_log.rewrite(lease_seq, {"expires_at": 0})


def _try_acquire_lease(lease_log: SequencedLog, lease_seconds: float) -> int | None:
    last_seq = lease_log.last_number()
    if last_seq and lease_log.read(last_seq)["expires_at"] > time.time():
        return None
    return (
        last_seq + 1
        if lease_log.claim(last_seq + 1, {"expires_at": time.time() + lease_seconds})
        else None
    )
