"""Helpers to keep off-heap memory within container limits over a long sequence of jobs."""

from __future__ import annotations

import logging

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

from scoreyard.llm.frames import MEGABYTE

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_DIAGNOSTIC_COMMAND_MBEAN = "com.sun.management:type=DiagnosticCommand"

logger = logging.getLogger(__name__)


def limit_native_memory(spark: SparkSession) -> None:
    """Cap the Arrow batch size and trim the driver JVM's native heap.

    Call this between jobs; it does not affect results. Unless the session sets a limit, batches are
    capped at a few megabytes, since 10,000 texts need hundreds of megabytes of buffers. Trimming
    returns freed native memory to the OS; planning a few hundred queries leaves about as much.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, 2 * MEGABYTE)
    try:
        logger.debug("%s", _run_jvm_command(spark, "systemTrimNativeHeap"))
    except Py4JError as error:
        logger.info("this JVM can't trim its native heap: %s", error)


def _run_jvm_command(spark: SparkSession, command: str) -> str:
    """Run a JVM diagnostic command by reflection, as Py4J can't access platform MBeans directly."""
    java = spark._jvm.java.lang
    management = spark._jvm.javax.management
    methods = java.Class.forName("javax.management.MBeanServer").getMethods()
    invoke = next(method for method in methods if method.getName() == "invoke")
    arguments = spark.sparkContext._gateway.new_array(
        java.Object, invoke.getParameterCount()
    )
    arguments[0], arguments[1] = (
        management.ObjectName(_DIAGNOSTIC_COMMAND_MBEAN),
        command,
    )
    return invoke.invoke(
        java.management.ManagementFactory.getPlatformMBeanServer(), arguments
    )
