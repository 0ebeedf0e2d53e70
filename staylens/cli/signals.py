"""Graceful shutdown for long-running commands."""

import signal
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Event


@contextmanager
def stop_request() -> Iterator[Event]:
    """Yield an event that is set on SIGINT (Ctrl-C) or SIGTERM (e.g. from a scheduler).

    The default handler raises in the middle of any in-flight JVM call, which breaks the connection.
    """
    stop_event = Event()
    old_handlers = {
        sig: signal.signal(sig, lambda *_: stop_event.set())
        for sig in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield stop_event
    finally:
        for sig, handler in old_handlers.items():
            signal.signal(sig, handler)
