"""End-to-end refresh plans: table dependencies by layer, and how an interrupted refresh resumes."""
