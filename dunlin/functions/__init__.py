"""Column expressions shared by the stages and reports. All of them run inside the JVM."""
