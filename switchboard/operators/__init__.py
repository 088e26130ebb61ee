"""DataFrame-to-DataFrame jobs of the weekly call-centre report."""
