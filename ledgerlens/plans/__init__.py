"""End-to-end jobs: each reads its inputs, runs one Spark plan per output,
writes the outputs below a folder it is given and returns what it wrote."""
