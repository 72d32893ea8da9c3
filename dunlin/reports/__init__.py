"""Reports, defined as transformations of the staged data. `queries` binds each report to its inputs."""
