"""JPEG and PNG decoding in the JVM.

Spark's image data source only decodes whole files, but photos here are stored as table rows. The
small Java UDF next to this module applies the same JDK readers to a column. It is compiled on
first use with Janino, the compiler that ships with Spark, so there is no build step.
"""

import io
import zipfile
from importlib import resources
from weakref import WeakSet

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import call_udf

from trinket.functions.common import ColumnOrName, column
from trinket.storage.scratch import create_scratch_folder

_UDF_NAME = "trinket_decode_photo"
_UDF_CLASS = "trinket.DecodePhoto"
_RESULT_SCHEMA = "width int, height int, means array<double>, centre_rgb array<int>, box int, rgb binary"

_registered_sessions: WeakSet[SparkSession] = WeakSet()


def decode_photo(spark: SparkSession, file_bytes: ColumnOrName) -> Column:
    """Decode a photo of any size into a struct, or null if it is not a complete JPEG or PNG.

    ``width``, ``height``, the channel ``means`` and ``centre_rgb`` are exact. ``rgb`` holds 8-bit
    pixels in row-major order, each the mean of a ``box`` x ``box`` block. ``box`` is 1 up to 67
    million pixels; larger photos are downsampled to keep ``rgb`` within 200 MB.
    """
    if spark not in _registered_sessions:
        _register_udf(spark)
        _registered_sessions.add(spark)
    return call_udf(_UDF_NAME, column(file_bytes))


def _register_udf(spark: SparkSession) -> None:
    jvm = spark._jvm
    compiler = jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook(resources.files(__package__).joinpath("DecodePhoto.java").read_text())

    jar_buffer = io.BytesIO()
    with zipfile.ZipFile(jar_buffer, "w") as archive:
        for class_name, bytecode in compiler.getBytecodes().items():
            archive.writestr(class_name.replace(".", "/") + ".class", bytes(bytecode))
    folder = create_scratch_folder(spark, "decoder")
    jar = folder / f"{folder.name}.jar"
    jar.write_bytes(jar_buffer.getvalue())
    spark.sql(f'ADD JAR "{jar.uri}"')

    java_udf = compiler.getClassLoader().loadClass(_UDF_CLASS).newInstance()
    result_type = jvm.org.apache.spark.sql.types.DataType.fromDDL(_RESULT_SCHEMA)
    spark._jsparkSession.udf().register(_UDF_NAME, java_udf, result_type)
