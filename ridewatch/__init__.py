"""ridewatch: event-time reports over taxi ride records, built on Spark DataFrames.

The library reads raw comma-separated trip files (or typed trip tables), validates
every line strictly, and computes two per-vendor reports:

* airport trips: per vendor and UTC hour of pickup, the passengers on airport
  flat-rate trips carrying two or more people;
* long trips: vendors with five or more trips of at least 20 minutes in a fixed
  3-hour pickup window, both as documented and with the hour-wrapped
  reading.

Every operator is a ``DataFrame -> DataFrame`` function that serves batch input
and, where it makes sense, Structured Streaming input.  Sub-packages:

``functions``  column expressions (line rule, durations, tuple text)
``sources``    readers for line tables, raw text folders and trip tables
``operators``  the reports, validation, lateness and disorder operators
``plans``      whole jobs that write report files, and per-table query entry points
``streaming``  Structured Streaming versions of the jobs
"""

__version__ = "0.1.0"
