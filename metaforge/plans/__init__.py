"""End-to-end jobs: each reads the stored input tables of a data folder and returns
(or writes) its result."""
