"""panelwise: Spark jobs and DataFrame operators for panel data (many dated
records per entity), built around monthly credit-card statement exports.

Subpackages: ``functions`` (scalar expressions), ``sources`` (schemas and file
formats), ``operators`` (DataFrame operators), ``plans`` (jobs over a folder
of exports), ``streaming`` (file-stream jobs with checkpointed restart).
"""

__version__ = "0.1.0"
