"""Models for debt collection strategy: debtor entity resolution, segmentation, propensity to pay and recovery amounts."""
