"""Models that are trained on the cluster and run inference entirely in the JVM."""
