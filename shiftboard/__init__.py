"""Defect statistics for circuit-board inspection, built on Spark.

Inspectors report a defect as machine, failure type and board position. The
package decodes those reports from a message log or table, archives them, assigns
each to a production date and shift, counts them in sliding windows and per shift,
keeps a keyed statistics table current, and answers the analyses built on top.

Layout: ``functions`` holds column expressions, ``operators`` DataFrame-to-DataFrame
steps, ``sources`` and ``sinks`` the edges, ``plans`` the batch jobs and
``streaming`` the Structured Streaming jobs.
"""
