"""Standard RDF terms recognized by the operators."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Vocabulary:
    """Namespace URIs of the standard vocabularies. Override the W3C defaults if a graph hosts its own copies."""

    rdf: str = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"
    rdfs: str = "http://www.w3.org/2000/01/rdf-schema#"
    owl: str = "http://www.w3.org/2002/07/owl#"
    xsd: str = "http://www.w3.org/2001/XMLSchema#"

    @property
    def type(self) -> str:
        return self.rdf + "type"

    @property
    def lang_string(self) -> str:
        return self.rdf + "langString"

    @property
    def string(self) -> str:
        return self.xsd + "string"

    @property
    def label(self) -> str:
        return self.rdfs + "label"

    @property
    def sub_class_of(self) -> str:
        return self.rdfs + "subClassOf"

    @property
    def sub_property_of(self) -> str:
        return self.rdfs + "subPropertyOf"

    @property
    def domain(self) -> str:
        return self.rdfs + "domain"

    @property
    def range(self) -> str:
        return self.rdfs + "range"

    @property
    def same_as(self) -> str:
        return self.owl + "sameAs"

    @property
    def equivalent_property(self) -> str:
        return self.owl + "equivalentProperty"

    @property
    def disjoint_with(self) -> str:
        return self.owl + "disjointWith"

    @property
    def functional_property(self) -> str:
        return self.owl + "FunctionalProperty"
