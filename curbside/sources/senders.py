"""Notification senders used by the alert notifier.

A sender has one method, ``send(notification)``, taking a dict with
``from_addr``, ``to_addr``, ``subject``, ``text`` and ``html`` (and
``drone_id`` and ``message_id``, the same when a delivery is repeated), and
raising on failure. Senders are pickled to the executors,
so they hold only configuration; connections are opened lazily per worker.
"""

from __future__ import annotations

import smtplib
import uuid
from email.message import EmailMessage

from pyarrow import fs


def build_email(notification: dict) -> EmailMessage:
    """An RFC 5322 message with a plain-text and an HTML part."""
    mail = EmailMessage()
    mail["From"] = notification["from_addr"]
    mail["To"] = notification["to_addr"]
    mail["Subject"] = notification["subject"]
    mail.set_content(notification["text"])
    mail.add_alternative(notification["html"], subtype="html")
    return mail


class SpoolSender:
    """Delivers by dropping each message as an ``.eml`` file into a pickup folder.

    Many mail transfer agents collect such a folder. The file is named after
    the notification's ``message_id``, so equal notifications stay apart and a
    repeated delivery rewrites its own file. The folder is an absolute path or
    a URI that every executor can reach; a storage that cannot be reached
    fails the send.
    """

    def __init__(self, folder: str):
        self.folder = folder

    def send(self, notification: dict) -> None:
        storage, folder = fs.FileSystem.from_uri(self.folder)
        storage.create_dir(folder, recursive=True)
        target = f"{folder}/{notification.get('message_id') or uuid.uuid4().hex}.eml"
        partial = f"{target}.{uuid.uuid4().hex}.part"
        with storage.open_output_stream(partial) as handle:
            handle.write(build_email(notification).as_bytes())
        storage.move(partial, target)


class SmtpSender:
    """Delivers through an SMTP server, one connection per Python worker."""

    def __init__(
        self,
        host: str,
        port: int = 587,
        username: str | None = None,
        password: str | None = None,
        starttls: bool = True,
        timeout: float = 30.0,
    ):
        self.host = host
        self.port = port
        self.username = username
        self.password = password
        self.starttls = starttls
        self.timeout = timeout
        self._client: smtplib.SMTP | None = None

    def __getstate__(self) -> dict:
        state = dict(self.__dict__)
        state["_client"] = None
        return state

    def _connect(self) -> smtplib.SMTP:
        client = smtplib.SMTP(self.host, self.port, timeout=self.timeout)
        if self.starttls:
            client.starttls()
        if self.username:
            client.login(self.username, self.password or "")
        return client

    def send(self, notification: dict) -> None:
        if self._client is None:
            self._client = self._connect()
        try:
            self._client.send_message(build_email(notification))
        except (smtplib.SMTPServerDisconnected, OSError):
            self._client = None
            raise
