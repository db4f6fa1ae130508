import os
import socket

import pytest

from buycast.learning import short_tasks


@pytest.mark.skipif(
    not hasattr(socket, "TCP_QUICKACK"), reason="only Linux has these options"
)
def test_disable_tcp_delay_sets_nodelay_and_keeps_sockets_open():
    with socket.socket() as tcp_socket, socket.socket(socket.AF_UNIX) as unix_socket:
        tcp_socket.settimeout(5)
        fds_before = set(os.listdir("/dev/fd"))
        short_tasks._disable_tcp_delay()
        assert tcp_socket.getsockopt(socket.IPPROTO_TCP, socket.TCP_NODELAY)
        assert not os.get_blocking(tcp_socket.fileno()) and os.get_blocking(
            unix_socket.fileno()
        )
        assert len(os.listdir("/dev/fd")) <= len(fds_before)
