"""Jobs and standard runs: the layer pipeline, reports and checks."""
