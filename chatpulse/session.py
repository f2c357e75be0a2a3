"""Session defaults and the shared working folder for checkpoints and job outputs."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "chatpulse",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor can reach.  Only a
    local-mode session without the setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    try:
        root = spark.conf.get("spark.checkpoint.dir")
    except Exception:
        root = None
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="chatpulse-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder name below the checkpoint root for one job run."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


# Python tasks run one per core, so their linear algebra should not start extra threads.
WORKER_ENV = {"OPENBLAS_NUM_THREADS": "1", "OMP_NUM_THREADS": "1", "MKL_NUM_THREADS": "1"}


def ship_package(spark: SparkSession) -> None:
    """Give Python workers single-threaded linear algebra and, in local mode, make
    ``chatpulse`` importable by them (once per application).

    On a cluster the package is installed on the executors or submitted with
    ``--py-files``; nothing is staged in a machine-local folder there.
    """
    sc = spark.sparkContext
    for key, value in WORKER_ENV.items():
        sc.environment.setdefault(key, value)
    app = sc.applicationId
    if app in _SHIPPED or not sc.master.startswith("local"):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="chatpulse-pkg-")
    archive = os.path.join(out_dir, "chatpulse.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            if "__pycache__" in folder:
                continue
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    # served to executors by the driver's file server for the application's lifetime
    sc.addPyFile(archive)
    _SHIPPED.add(app)
