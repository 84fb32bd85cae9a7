"""Models trained on listening history. Only fixed-size model parameters are collected from the cluster."""
