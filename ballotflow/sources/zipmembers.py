"""Per-archive helpers that run inside Spark tasks.

Only the standard library is used: ``zipfile`` to read an archive's central
directory and stream members, ``csv`` to split a header line. The functions
work on one archive at a time and never hold more than one member in memory.
"""

from __future__ import annotations

import csv
import io
import re
import struct
import zipfile
from collections.abc import Iterable, Iterator

def member_is_safe(name: str) -> bool:
    """False for names that would land outside the target folder: absolute or with a '..' segment."""
    return not name.startswith("/") and ".." not in name.split("/")


def header_names(first_bytes: bytes, encoding: str = "iso-8859-1") -> list[str]:
    """Column names of a ``;``-separated header line, quotes removed."""
    line = first_bytes.split(b"\n", 1)[0].rstrip(b"\r").decode(encoding)
    return next(csv.reader([line], delimiter=";", quotechar='"'), [])


#: Folder below the raw folder for copies of members whose own names Spark's file listing hides.
RENAMED = "_renamed/"


def readable_name(member: str) -> str:
    """Where below the raw folder Spark can read a staged member: its name, unless that begins with ``_`` or ``.``."""
    folder, slash, name = member.rpartition("/")
    return f"{RENAMED}{folder}{slash}n{name}" if name[:1] in ("_", ".") else member


def storage(path: str):
    """The file system and inner path of a path as Spark writes it (``s3a`` is ``s3`` here)."""
    from urllib.parse import quote

    import pyarrow.fs as pafs

    uri = quote(path, safe=":/")
    return pafs.FileSystem.from_uri("s3" + uri[3:] if uri.startswith("s3a:") else uri)


def open_object(content: bytes | None, path: str | None = None):
    """A binary file over in-memory bytes, or over the object at ``path`` when no bytes are given."""
    if content is not None:
        return io.BytesIO(content)
    fs, inner = storage(path)
    source = fs.open_input_file(inner)
    # zipfile looks for records before the start of a very small archive, which only in-memory files report as it expects.
    return io.BytesIO(source.read()) if source.size() < 1024 else source


def open_archive(content: bytes | None, path: str | None = None) -> zipfile.ZipFile:
    """The archive in ``content``, or at ``path`` when no bytes are given."""
    return zipfile.ZipFile(open_object(content, path))


def list_members(archive: str, content: bytes | None) -> Iterator[dict]:
    """One record per member (``readable`` True), or one unreadable record for a broken archive.

    Folders are listed only if their names are unsafe. A storage error is
    raised, so that the task is tried again.
    """
    source = open_object(content, archive)
    try:
        with zipfile.ZipFile(source) as z:
            infos = [i for i in z.infolist() if not (i.is_dir() and member_is_safe(i.filename))]
    except (zipfile.BadZipFile, EOFError, ValueError, struct.error):
        yield {"archive": archive, "member": None, "size": None, "readable": False}
        return
    for i in infos:
        yield {"archive": archive, "member": i.filename, "size": i.file_size, "readable": True}


def read_members(
    archive: str, content: bytes | None, members: Iterable[str], header_only: bool = False
) -> Iterator[tuple[str, bytes | None, int, list[str]]]:
    """``(member, bytes, size, header names)`` for each requested member of one archive.

    With ``header_only`` only the first line is decompressed and the
    returned bytes are None.
    """
    with open_archive(content, archive) as z:
        for m in members:
            if header_only:
                with z.open(m) as src:
                    head = src.readline()
                yield m, None, z.getinfo(m).file_size, header_names(head)
            else:
                data = z.read(m)
                yield m, data, len(data), header_names(data)


#: A line that holds only white space, but not nothing.
_BLANK_LINE = re.compile(rb"\n[\x00-\x09\x0b-\x20]*[\x00-\x09\x0b\x0c\x0e-\x20]\r?\n")


def copy_member(
    archive: str, content: bytes | None, member: str, fs, target: str, chunk: int = 1 << 20
) -> tuple[int, list[str], bool]:
    """Stream one member to ``target`` on ``fs`` through a temporary name; returns (bytes, header, has white-space lines).

    The temporary file sits beside the target under a dot-name (hidden from
    Spark's file listing) and is moved into place once complete, so a reader
    never sees a partial member and a retried task rewrites the same bytes.
    """
    import uuid

    folder, _, name = target.rpartition("/")
    tmp = f"{folder}/.{name}.{uuid.uuid4().hex}.tmp"
    fs.create_dir(folder, recursive=True)
    size = 0
    head = b""
    blank, line = False, b"\n"  # the line that the last block ended in, as long as it is blank
    with open_archive(content, archive) as z, z.open(member) as src:
        out = fs.open_output_stream(tmp)
        try:
            while True:
                block = src.read(chunk)
                if not block:
                    break
                if b"\n" not in head:
                    head += block[: block.find(b"\n") + 1 or None]
                out.write(block)
                size += len(block)
                if not blank:
                    line += block
                    blank = _BLANK_LINE.search(line) is not None
                    line = line[line.rfind(b"\n"):]
                    line = line if not line.strip(bytes(range(33))) else b"x"
        finally:
            out.close()
    fs.move(tmp, target)
    return size, header_names(head), blank or _BLANK_LINE.search(line + b"\n") is not None
