"""gridfit: grid-maze analytics and linear-model fitting as Spark DataFrame jobs.

Subpackages:

* ``functions`` - column expressions (wall bits, shapes, roles, byte codec, dot products).
* ``sources``   - maze file codec (headers, decode, encode, file sink), typed readers.
* ``operators`` - table operators: cells, validation, paths, geometry, fitting, logs.
* ``plans``     - named jobs composed from the operators, with reference SQL beside them.
* ``streaming`` - Structured Streaming versions of ingest, verdicts and monitors.
"""

__version__ = "0.1.0"
