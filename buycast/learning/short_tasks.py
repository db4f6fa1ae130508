"""Tune Python worker processes for running thousands of consecutive short tasks."""

import gc
import os
import socket
import stat
from contextlib import suppress
from functools import cache

import numpy as np

_LARGEST_TEMPORARY_BYTES = 2**24


def tune_short_task() -> None:
    """Reduce per-task overhead without affecting results. Call in a task before it reads input."""
    _warm_up_allocator()
    _disable_tcp_delay()


@cache
def _warm_up_allocator() -> None:
    # Spark runs garbage collection after every task; traversing imported modules takes 30 ms.
    gc.freeze()
    # Once an array this large has been freed, the allocator reuses the pages of smaller ones.
    np.empty(_LARGEST_TEMPORARY_BYTES, np.uint8)


def _disable_tcp_delay() -> None:
    """Avoid loopback TCP delays of up to 40 ms each at the end of a task's input and output.

    Unix domain sockets have no such delay, but cannot be enabled once the session has started.
    """
    if not hasattr(socket, "TCP_QUICKACK") or not os.path.isdir("/dev/fd"):
        return
    for fd in map(int, os.listdir("/dev/fd")):
        with suppress(OSError):
            if stat.S_ISSOCK(os.fstat(fd).st_mode):
                with socket.socket(fileno=os.dup(fd)) as connection:
                    for option in (socket.TCP_NODELAY, socket.TCP_QUICKACK):
                        connection.setsockopt(socket.IPPROTO_TCP, option, True)
