"""File system helpers on the Hadoop FileSystem API, so paths may be local, HDFS or object stores."""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_SETTING = "tierfare.output.dir"


def output_root(spark: SparkSession, name: str) -> str:
    """Shared folder for a job's output.

    Taken from the tierfare.output.dir setting, else a folder beside the
    cluster's checkpoint directory (spark.checkpoint.dir), which is shared
    storage every executor can reach.
    """
    base = spark.conf.get(OUTPUT_DIR_SETTING, None)
    if not base:
        checkpoint = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
        if not checkpoint:
            raise ValueError(f"set {OUTPUT_DIR_SETTING} or spark.checkpoint.dir to a shared folder")
        base = checkpoint.rstrip("/") + "/tierfare-output"
    return base.rstrip("/") + "/" + name


class Storage:
    """Thin access to the Hadoop FileSystem of a path."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._path(path)))

    def mkdirs(self, path: str) -> None:
        self._fs(path).mkdirs(self._path(path))

    def list_names(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return sorted(str(s.getPath().getName()) for s in self._fs(path).listStatus(self._path(path)))

    def list_files(self, path: str) -> list[str]:
        """Data files directly in a folder (names starting with '_' or '.' are skipped)."""
        if not self.exists(path):
            return []
        out = []
        for s in self._fs(path).listStatus(self._path(path)):
            name = str(s.getPath().getName())
            if s.isFile() and not name.startswith(("_", ".")):
                out.append(str(s.getPath().toString()))
        return sorted(out)

    def rename(self, src: str, dst: str) -> None:
        """Atomic move of a file or folder (a directory rename on HDFS and local file systems); fails if refused."""
        self.mkdirs(str(self._path(dst).getParent().toString()))
        if not self._fs(src).rename(self._path(src), self._path(dst)):
            raise OSError(f"could not move {src} to {dst}")

    def write_text(self, path: str, text: str) -> None:
        """Create a small file; fails if it exists, so a record is never overwritten."""
        out = self._fs(path).create(self._path(path), False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, path: str) -> str:
        stream = self._fs(path).open(self._path(path))
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def file_fingerprint(self, paths: list[str]) -> list[tuple[str, int, int]]:
        """(path, length, modification time) of each input file, for run identities."""
        out = []
        for p in paths:
            st = self._fs(p).getFileStatus(self._path(p))
            out.append((p, int(st.getLen()), int(st.getModificationTime())))
        return sorted(out)


class VersionedOutput:
    """An output folder whose content is replaced by publishing new versions.

    Data goes to <root>/v=<version>/; publishing appends a commit record to
    <root>/_commits/.  The current version is the one named by the newest
    commit, so switching versions is a single file creation: readers see the
    old or the new output, never a mix, and old versions are left in place
    for the operator's retention policy.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.storage = Storage(spark)

    @staticmethod
    def new_version_id() -> str:
        return f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"

    def version_path(self, version: str) -> str:
        return f"{self.root}/v={version}"

    def commits(self) -> list[dict]:
        names = [n for n in self.storage.list_names(f"{self.root}/_commits") if n.endswith(".json")]
        return [json.loads(self.storage.read_text(f"{self.root}/_commits/{n}")) for n in names]

    def current(self) -> dict | None:
        commits = self.commits()
        return commits[-1] if commits else None

    def current_path(self) -> str | None:
        c = self.current()
        return self.version_path(c["version"]) if c else None

    def publish(self, version: str, **info) -> dict:
        record = {"version": version, "published_ms": int(time.time() * 1000), **info}
        name = f"{self.new_version_id()}.json"
        self.storage.write_text(f"{self.root}/_commits/{name}", json.dumps(record, sort_keys=True))
        return record
