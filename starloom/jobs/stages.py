"""Run jobs in dependency order and track completion so that an interrupted run can resume."""

import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession

from starloom.concurrency import map_concurrently
from starloom.sources import files

log = logging.getLogger(__name__)


class Stage(NamedTuple):
    """An invocation of a job that overwrites its own output, plus its downstream stages.

    For a resumable job, ``resume_argument`` names the parameter that receives a resume key. The key
    is stable as long as the job's arguments and upstream output are unchanged.
    """

    name: str
    job: Callable[..., object]
    arguments: Mapping[str, object]
    then: Sequence["Stage"] = ()
    resume_argument: str | None = None

    def names(self) -> list[str]:
        """Return the names of this stage and all downstream stages."""
        return [self.name, *[name for stage in self.then for name in stage.names()]]


def run_stages(
    spark: SparkSession,
    root: Stage,
    markers_folder: str,
    resume: bool = False,
    stop_after: str | None = None,
) -> list[str]:
    """Run ``root``, then its downstream branches concurrently; return the stage names that ran.

    Each successful stage writes a completion marker with its arguments and the upstream output
    version. With ``resume``, a stage whose marker still matches is skipped. The marker is cleared
    before a stage starts, so partial output is never treated as complete.

    A failure blocks only its downstream stages and is raised at the end. Stages downstream of
    ``stop_after`` are left for a later run.
    """
    if stop_after is not None and stop_after not in root.names():
        raise ValueError(
            f"unknown stage {stop_after!r}; use one of {', '.join(root.names())}"
        )
    executed: set[str] = set()
    failures: dict[str, Exception] = {}

    def run_stage(stage: Stage, upstream_version: str | None) -> None:
        inputs = {"arguments": repr(stage.arguments), "built_on": upstream_version}
        marker_path = files.join(markers_folder, f"{stage.name}.json")
        marker = files.read_json_record(spark, marker_path) if resume else None
        if not marker or marker["inputs"] != inputs:
            files.write_json_record(spark, marker_path, {})
            resume_key = (
                f"{stage.name}-{uuid.uuid5(uuid.NAMESPACE_OID, repr(inputs)).hex[:12]}"
            )
            resume_kwargs = (
                {stage.resume_argument: resume_key} if stage.resume_argument else {}
            )
            try:
                stage.job(spark, **stage.arguments, **resume_kwargs)
            except Exception as exc:
                log.error("stage %s failed: %s", stage.name, exc)
                failures[stage.name] = exc
                return
            marker = {"version": uuid.uuid4().hex, "inputs": inputs}
            files.write_json_record(spark, marker_path, marker)
            executed.add(stage.name)
        log.info(
            "stage %s %s",
            stage.name,
            "finished" if stage.name in executed else "is up to date",
        )
        if stage.name != stop_after:
            map_concurrently(
                spark, lambda child: run_stage(child, marker["version"]), stage.then
            )

    run_stage(root, None)
    if failures:
        raise ExceptionGroup(
            f"failed stages: {', '.join(failures)}", list(failures.values())
        )
    return [name for name in root.names() if name in executed]
