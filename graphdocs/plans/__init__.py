"""Job specs and the pipelines they describe: harvest, build and store maintenance."""
