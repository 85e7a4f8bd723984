"""Jobs and reports composed from the operators.

`layers` builds the medallion layers lazily from the landed tables;
`bars` and `ticks` hold one function per report or dataset, each taking a
session and the folder of landed tables; `jobs` runs the writing jobs.
"""
